"""Streaming jobs that update tables incrementally as files arrive.

Each job processes any new files and then stops, so it can be run by any scheduler. Checkpoints are
stored in the target. When restarted with the same target, a job resumes from its checkpoint and
replays any interrupted batch without losing or duplicating rows.
"""

"""Registry of jobs exposed by the CLI. Each takes a session and a source and returns a DataFrame."""

from __future__ import annotations

from cleansheet.models import anomalies, forecast, line_ups, networks, styles, valuation
from cleansheet.plans import (
    database_load,
    etl,
    findings,
    history,
    incremental,
    player_view,
    restore,
    single_workbook,
    workbook_etl,
    workbook_extracts,
)
from cleansheet.quality import keys, ledger, profiles, records, workbooks
from cleansheet.reports import careers, matches, players, teams, transfers
from cleansheet.streaming import ledger as ledger_stream
from cleansheet.streaming import refresh
from cleansheet.streaming import stats as stats_stream
from cleansheet.streaming import transfers as transfers_stream

JOBS_BY_TOPIC = {
    "Loading an extract": (
        etl.etl_run,
        findings.quality_findings,
        findings.cleaning_funnel,
        findings.append_findings_ledger,
        etl.publish_player_view,
        player_view.preview_player_view,
        etl.cascade_cleanup,
        etl.load_teams,
        etl.load_players,
        etl.load_matches,
        etl.load_player_stats,
        etl.load_transfers,
        database_load.database_etl_run,
        database_load.load_database_tables,
        restore.restore_integer_columns,
        incremental.load_stats_by_season,
        incremental.upsert_players,
        incremental.players_refresh_diff,
    ),
    "Loading workbooks": (
        single_workbook.single_workbook_etl_run,
        workbook_etl.workbook_etl_run,
        workbook_etl.workbook_player_view,
        history.player_version_history,
        workbook_extracts.extract_sheet_counts,
        workbook_extracts.extract_workbook_cells,
        workbook_extracts.extract_players_sheet,
        workbook_extracts.extract_stats_sheet,
    ),
    "Streams": (
        refresh.scheduled_refresh,
        stats_stream.stream_clean_stats,
        stats_stream.stream_player_totals,
        stats_stream.stream_late_matches,
        transfers_stream.stream_clean_transfers,
        transfers_stream.stream_first_arrivals,
        ledger_stream.stream_ledger_hourly,
    ),
    "Audits": (
        workbooks.workbook_schema_drift,
        workbooks.workbook_type_errors,
        workbooks.workbook_rejected_rows,
        workbooks.league_delivery_status,
        profiles.column_profile,
        profiles.parse_contract_dates,
        profiles.country_spellings,
        profiles.approx_key_counts,
        profiles.heavy_reference_keys,
        profiles.audit_sample,
        keys.integrity_audit,
        keys.rejected_rows,
        keys.duplicate_key_report,
        keys.missing_parent_keys,
        keys.unreferenced_parents,
        records.expired_contracts,
        records.incomplete_teams,
        records.repeated_appearances,
        records.score_mismatches,
        records.transfer_chain_breaks,
        records.duplicate_player_groups,
        ledger.ledger_daily_trend,
        ledger.ledger_compaction,
    ),
    "Reports": (
        players.player_season_totals,
        players.player_rolling_form,
        players.hat_trick_matches,
        players.top_scorers_by_country,
        players.scouting_shortlist,
        players.approx_active_players,
        careers.player_country_history,
        careers.player_team_spells,
        careers.player_totals_by_club,
        teams.squad_summary,
        teams.country_age_rollup,
        teams.season_standings,
        teams.unbeaten_runs,
        matches.publish_match_view,
        matches.head_to_head,
        matches.referee_cards,
        transfers.team_transfer_balance,
        transfers.country_transfer_flows,
        transfers.approx_fee_quantiles,
    ),
    "Models": (
        networks.league_groups,
        networks.transfer_pagerank,
        networks.team_strength_ratings,
        valuation.market_value_model,
        forecast.match_outcome_model,
        styles.player_style_clusters,
        styles.similar_players,
        anomalies.suspicious_stat_rows,
        line_ups.resolve_unknown_players,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

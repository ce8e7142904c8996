"""Reports on players, teams, matches and transfers, computed directly from an extract."""

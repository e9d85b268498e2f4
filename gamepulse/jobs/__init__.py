"""Ready-to-run reports: each function takes a session and an export folder
(holding ``game_events``, ``paid_installs`` and ``organic_installs`` as
Parquet) and returns the report as a lazy DataFrame."""

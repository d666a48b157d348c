"""Jobs that unload, backfill and maintain lake tables, and report on requests, runs and lakes."""

"""Multi-step jobs: ingest, rollup and export, publish, the hourly job, SQL runner, ready-made queries."""

"""Multi-stage jobs (load, clean, build, check, publish) and the table-level
entry points that run them over a folder of source tables."""

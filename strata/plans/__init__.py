"""The jobs, one module per data domain; each ``run_<job>(spark, source_dir)`` returns its result."""

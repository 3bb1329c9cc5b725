"""Named jobs.  Each query function takes ``(spark, data_dir)``, reads the raw
tables of ``data_dir`` and returns a lazy ``DataFrame``; ``run_*`` functions
also write their outputs."""

"""Jobs.  Each module exposes DataFrame functions and ``(spark, data_dir)`` runners."""

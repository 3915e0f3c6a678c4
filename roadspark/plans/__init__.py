"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame; jobs that write files put
them in a fresh folder under the shared checkpoint folder."""

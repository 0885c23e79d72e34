"""End-to-end jobs. Each public function takes ``(spark, tables_dir, ...)``,
reads the tables it needs and returns a lazy DataFrame."""

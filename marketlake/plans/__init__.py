"""Jobs: the pipeline stages, the serving layer and the reports.

Every job function takes ``(spark, base_dir)`` (plus optional parameters) and
returns a lazy DataFrame; ``base_dir`` holds one Parquet table per name.
"""

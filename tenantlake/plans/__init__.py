"""The named jobs. Each takes ``(spark, base_dir)``, reads the raw tables
under ``base_dir``, runs the operators (writing any stores the job keeps) and
returns the job's result as a DataFrame."""

"""Where tables come from and go to: Parquet table folders and JDBC databases."""

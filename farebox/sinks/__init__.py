"""Writers for tables, Parquet paths, month partitions and relational databases."""

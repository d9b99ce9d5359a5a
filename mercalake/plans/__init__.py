"""The sales, post and sentiment jobs. Functions named after a query take (spark, tables_dir)."""

"""The sales job, its medallion layers and the tables merged from its runs."""

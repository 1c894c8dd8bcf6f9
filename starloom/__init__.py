"""An incrementally loaded sales star schema and its reports, built on PySpark."""

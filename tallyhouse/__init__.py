"""An online shop's data warehouse on Spark: from landing files to a star schema, KPIs and reports."""

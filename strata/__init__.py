"""strata: lakehouse ELT on Apache Spark — sources, tables, rules, change feeds and reports."""

"""strata: a retail warehouse on Spark.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned into silver,
modelled as a star schema in gold and audited by data-quality checks. Every
step is a DataFrame operator built from Spark built-ins.
"""

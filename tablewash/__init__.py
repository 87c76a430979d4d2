"""tablewash: clean messy tables and explore them with PySpark.

Composable ``DataFrame -> DataFrame`` operators for staging, deduplicating,
standardizing, profiling and imputing tables, plus ready-made cleaning jobs and
reports for company-layoff and retail-sales data.  Every operator is built from
Spark's own expressions so that Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"

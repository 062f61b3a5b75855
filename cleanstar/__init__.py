"""cleanstar: cleaning operational maintenance data and loading it into dimensional tables on Spark.

Composable DataFrame operators find repeat events in a history table, fill missing
categories from group modes with ordered fallbacks, normalize free text and reduce it
to controlled-vocabulary concepts, build catalogs with repeatable surrogate keys,
number fact rows, report what was dropped and publish target tables whole. Two jobs
are composed from them: maintenance reschedulings and purchase catalogs.
"""

__version__ = "0.1.0"

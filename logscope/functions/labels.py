"""Status-code labels used by the status report.

The built-in table covers the five codes a shop's front end mostly answers
with; any other code is reported as ``OTHER_CODE``. A full lookup table (for
instance ``status_labels``) can replace it, see ``operators.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from logscope.functions.literals import literal_rows

# Built-in French labels of the five common status codes, by code.
DEFAULT_LABELS = {
    200: "Succès de la requête",
    301: "Redirection",
    403: "Accès refusé",
    404: "Ressource non trouvée",
    500: "Erreur interne du serveur",
}

# Label of every code that has no (non-null) label.
OTHER_CODE = "Autre code"

LABEL_SCHEMA = StructType([StructField("code", IntegerType()), StructField("description", StringType())])


def default_labels(spark: SparkSession) -> DataFrame:
    """The built-in labels as a five-row DataFrame ``(code int, description string)``."""
    return literal_rows(spark, sorted(DEFAULT_LABELS.items()), LABEL_SCHEMA)

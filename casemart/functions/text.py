"""Text normalisation for comparing names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casemart.functions.columns import ColumnOrName


@F.pandas_udf(StringType())
def _normalize_nfc(text: pd.Series) -> pd.Series:
    return text.astype("string").str.normalize("NFC")


def fold_name(name: ColumnOrName) -> Column:
    """Normalise a name to Unicode NFC, lower-case it, and strip spaces and asterisks from both ends.

    Spark has no Unicode normaliser, so this uses a pandas UDF: apply it to distinct names, not to every report.
    """
    return F.btrim(F.lower(_normalize_nfc(name)), F.lit(" *"))

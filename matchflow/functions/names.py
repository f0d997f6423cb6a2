"""Player-name normalisation (Spark has no Unicode decomposition built in)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def clean_name_series(names: pd.Series) -> pd.Series:
    """NFKD, drop non-ASCII, keep ASCII letters and white space, lower-case, trim.

    'Zoë O'Néil-Day' -> 'zoe oneilday'; 'Øster' -> 'ster' (Ø has no
    decomposition).  NULL becomes the empty text.  Idempotent.
    """
    s = names.fillna("").astype(str)
    ascii_only = s.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")
    return ascii_only.str.replace(r"[^A-Za-z\s]", "", regex=True).str.lower().str.strip()


@pandas_udf(T.StringType())
def _clean_name_udf(names: pd.Series) -> pd.Series:
    # Lineups repeat the same names again and again; each is cleaned once a batch.
    codes, distinct = pd.factorize(names.fillna(""))
    return clean_name_series(pd.Series(distinct, dtype=object)).take(codes).reset_index(drop=True)


def clean_name(col) -> Column:
    """Arrow-batched name cleaning as a column expression."""
    return _clean_name_udf(F.col(col) if isinstance(col, str) else col)

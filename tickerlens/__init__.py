"""tickerlens: daily stock price reports on Apache Spark.

The three reports are :func:`ticker_summary`, :func:`sector_year_report` and
:func:`similar_pairs`; each takes DataFrames and returns a DataFrame built
from built-in Spark operations only.
"""

from tickerlens.plans.pairs import similar_pairs
from tickerlens.plans.summary import ticker_summary
from tickerlens.sources.tables import read_companies, read_prices

__version__ = "0.1.0"

__all__ = ["read_companies", "read_prices", "similar_pairs", "ticker_summary"]

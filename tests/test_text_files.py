"""Text that passes through delimited files comes back as it was."""

from tickerlens.schemas import COMPANIES
from tickerlens.sources.sinks import read_report, write_report
from tickerlens.sources.tables import read_companies

# Invented company names that are hard to store in delimited text.
NAMES = ["", None, "two\nlines", "carriage\rreturn", "both\r\nends", 'ALPHA ""A"", "INC."', " spaced ", "next\u0085line", "a,b", "\\", "N/A"]


def test_names_survive_reports_and_tables(spark, workdir):
    rows = [(f"T{i}", "NYSE", name, None, "") for i, name in enumerate(NAMES)]
    path = write_report(spark.createDataFrame(rows, COMPANIES), f"{workdir}/companies.csv")
    for table in (read_report(spark, path, COMPANIES), read_companies(spark, path)):
        assert sorted(map(tuple, table.collect())) == sorted(rows)

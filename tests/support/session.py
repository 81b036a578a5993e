"""Spark session settings and query plan helpers."""

import io
from contextlib import redirect_stdout

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()

"""Outcome of a feed request, as expressions over fetch_log joined to the catalog.

A request ends in one of five states, tested in this order:

* ``timeout``     no HTTP status was recorded;
* ``http_error``  a status other than 200;
* ``missing``     nothing landed although the server answered 200;
* ``bad_header``  the body does not start with the header the catalog expects
                  for the series (HTML error pages land here), or the series
                  is unknown to the catalog;
* ``ok``          a landed CSV file with the expected header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("ok", "missing", "bad_header", "http_error", "timeout")


def expected_header(date_header="date_header", value_header="value_header") -> Column:
    """The first line a good feed file starts with: ``<date header>,<value header>``."""
    return F.concat(F.col(date_header), F.lit(","), F.col(value_header))


def request_status(http_status="http_status", file_name="file_name",
                   first_line="first_line") -> Column:
    """Status label; needs the catalog's date_header and value_header joined in."""
    header_ok = F.coalesce(F.col(first_line) == expected_header(), F.lit(False))
    return (
        F.when(F.col(http_status).isNull(), F.lit("timeout"))
        .when(F.col(http_status) != 200, F.lit("http_error"))
        .when(F.col(file_name).isNull(), F.lit("missing"))
        .when(~header_ok, F.lit("bad_header"))
        .otherwise(F.lit("ok"))
    )


def is_good_request(http_status="http_status", file_name="file_name",
                    first_line="first_line") -> Column:
    """True for a request that landed a CSV file with the expected header."""
    return request_status(http_status, file_name, first_line) == F.lit("ok")

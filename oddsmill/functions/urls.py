"""Column expressions for cleaning URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the base URL before the "?", the query string, and the fragment including its "#".
_URL_WITH_QUERY_PATTERN = r"(?s)^([^?#]*)\?([^#]*)(.*)"


def remove_query_parameter(url: Column, name: str) -> Column:
    """Remove the query parameter `name` and any parameters without a value from the URL.

    The rest is kept verbatim, with repeated parameters grouped at their first occurrence. The "?"
    is dropped if no parameters remain.
    """
    base_url, query, fragment = (
        F.regexp_extract(url, _URL_WITH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )

    def get_key(param: Column) -> Column:
        return F.substring_index(param, "=", 1)

    remaining_params = F.filter(
        F.split(query, "&"),
        lambda param: param.rlike("(?s)^[^=]*=.") & (get_key(param) != name),
    )
    grouped_params = F.transform(
        F.array_distinct(F.transform(remaining_params, get_key)),
        lambda key: F.filter(remaining_params, lambda param: get_key(param) == key),
    )
    separator = F.when(F.size(remaining_params) > 0, "?").otherwise("")
    cleaned = F.concat(
        base_url, separator, F.array_join(F.flatten(grouped_params), "&"), fragment
    )
    return F.when(url.rlike(_URL_WITH_QUERY_PATTERN), cleaned).otherwise(url)

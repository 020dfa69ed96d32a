"""Column expressions for URLs and HTTP headers. Headers are ordered arrays of (``name``, ``value``) structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Headers that a 304 must not update in a stored response (RFC 9111, 3.1 and 3.2): hop-by-hop
# headers and those that describe the stored body.
UNMERGED_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters used only to track traffic sources.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_HEADER_FIELD_PATTERN = r"\n([!-9;-~]+):[ \t]*([^\r\n]*)"


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, returning null if it is not an absolute URL.

    Lowercases the scheme and host, and removes enclosing angle brackets, default ports, the fragment
    and tracking parameters. An empty path becomes ``/``, and query parameters are sorted.
    """
    trimmed = btrim(url, lit("<> \t"))
    scheme, userinfo, host, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 6)
    )
    origin = concat(lower(scheme), lit("://"), userinfo, lower(host))
    normalized_origin = regexp_replace(
        origin, r"^(http://.*):80$|^(https://.*):443$|^(.*):$", "$1$2$3"
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(normalized_origin, coalesce(nullif(path, lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(trimmed.rlike(_URL_PATTERN), concat_ws("?", base_url, sorted_query))


def parse_fields(header_block: Column) -> Column:
    """Parse the header fields after the start line, unfolding continuation lines and skipping lines with no name."""
    unfolded = regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(name.alias("name"), rtrim(value).alias("value")),
    )


def field(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null if there is none."""
    return get(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower()), 0
    )["value"]


def merge_fields(stored_headers: Column, new_headers: Column) -> Column:
    """Merge a 304's headers into a stored response, replacing all stored headers with the same name.

    Headers listed in ``UNMERGED_FIELDS`` or in the 304's ``Connection`` header are not merged.
    """
    connection_options = split(
        lower(coalesce(field(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )

    def is_mergeable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*UNMERGED_FIELDS) & ~array_contains(connection_options, name)

    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~exists(
                updates, lambda update: lower(update["name"]) == lower(header["name"])
            )

        return concat(
            F.filter(coalesce(stored_headers, array()), has_no_update), updates
        )

    # Bind the updates through a single-element array so they are not re-evaluated for every stored header.
    return transform(
        array(F.filter(coalesce(new_headers, array()), is_mergeable)), apply_updates
    )[0]

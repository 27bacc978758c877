"""Normalization of free-text input. Whitespace always means Unicode whitespace, including no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

ADDRESS_TAIL_WORDS = 5
MAPS_URL_PREFIX = "https://www.google.com/maps/place/"

# Spark's url_encode uses form encoding; these replacements convert it to URL path encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}

# Match everything before the first four-digit word, or the first word if the title starts with one or has none.
_DISTRICT_IN_TITLE = r"^(?:(?![0-9]{4} ).*?(?= [0-9]{4}(?: |$))|[^ ]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a precinct or district name for comparison."""
    return F.upper(trim_whitespace(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Return the distinct whitespace-delimited tokens with at least `min_length` characters."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(rf"(?U)\S{{{min_length},}}"), 0)
    )


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9. Null becomes an empty string."""
    return null_to_empty(F.regexp_replace(text, "[^0-9]+", ""))


def normalize_location(text: Column | str) -> Column:
    """Normalize a location to an alias key: lowercase, trim, remove '*' and ',', and collapse whitespace.

    Trimming happens before punctuation is removed, so '* Old Mill' keeps a leading space. Stored
    alias lists depend on this order.
    """
    return collapse_whitespace(
        F.regexp_replace(trim_whitespace(F.lower(text)), "[*,]", "")
    )


def address_tail(location_norm: Column | str) -> Column:
    """Return a normalized location's last five words (the likely address), or null if it has five or fewer."""
    text = F.trim(location_norm)
    return F.nullif(F.substring_index(text, " ", -ADDRESS_TAIL_WORDS), text)


def extract_district(title: Column | str) -> Column:
    """The district that a sign-up page's title names: 'Upper Elm 2024 Fall' gives 'UPPER ELM'."""
    return null_to_empty(
        F.upper(
            F.regexp_extract(F.trim(collapse_whitespace(title)), _DISTRICT_IN_TITLE, 0)
        )
    )


def maps_url(address: Column | str) -> Column:
    """Build a Google Maps URL, or return an empty string if the address is null or empty."""
    encoded = F.url_encode(address)
    for form_token, path_token in _FORM_TO_PATH_ENCODING.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return F.when(
        F.length(address) > 0, F.concat(F.lit(MAPS_URL_PREFIX), encoded)
    ).otherwise("")

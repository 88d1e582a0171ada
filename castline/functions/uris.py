"""Column functions for audio URLs and storage URIs of the form ``[connection+]type://unit/key``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import instr, length, struct, substr, substring_index, when

STORAGE_TYPES = ("s3", "az")
WEB_TYPES = ("http", "https")
DEFAULT_CONNECTION = "default"

# File extensions supported by the speech recognizer.
AUDIO_EXTENSIONS = ("mp3", "m4a", "wav")


def stored_path(uri: Column) -> Column:
    """Return a transcript's storage path: the text after the first '://', or null if there is no '://'."""
    separator_pos = instr(uri, "://")
    return when(separator_pos > 0, substr(uri, separator_pos + 3))


def parse_uri(uri: Column, allow_web: Column | bool = True) -> Column:
    """Parse a URI into a struct of conn_name, conn_type, storage_unit and key_path, or null if it is invalid."""
    scheme = substring_index(uri, "://", 1)
    path = stored_path(uri)
    scheme_prefix = substring_index(scheme, "+", 1)
    scheme_suffix = substr(scheme, length(scheme_prefix) + 2)
    conn_type = when(scheme_suffix == "", scheme_prefix).otherwise(scheme_suffix)
    is_web = conn_type.isin(*WEB_TYPES)
    conn_name = when((scheme_suffix == "") & ~is_web, DEFAULT_CONNECTION).otherwise(
        scheme_prefix
    )
    storage_unit = substring_index(path, "/", 1)
    key_path = substr(path, length(storage_unit) + 2)
    is_supported = conn_type.isin(*STORAGE_TYPES) | (
        is_web & (scheme_prefix == conn_type) & allow_web
    )
    return when(
        is_supported & (storage_unit != "") & (key_path != ""),
        struct(
            conn_name.alias("conn_name"),
            conn_type.alias("conn_type"),
            storage_unit.alias("storage_unit"),
            key_path.alias("key_path"),
        ),
    )


def is_safe_relative_path(path: Column) -> Column:
    """Check that a file path stays inside its base directory and has no segment over 255 characters."""
    return ~path.rlike(r"(?:^|/)(?:\.{0,2}(?:/|\z)|[^/]{256})|\x00")


def audio_url_or_null(url: Column) -> Column:
    """Return the URL if it has a supported audio extension, with or without a query string; otherwise null."""
    return when(url.rlike(rf"\.(?:{'|'.join(AUDIO_EXTENSIONS)})(?:\?|\z)"), url)

"""Predicates that classify catalog rows, listing rows and tombstones by entry type and extension."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Directory entry types stored in the catalog.
ENTRY_TYPES = ("file", "directory", "link", "other")

# Extensions of gallery pictures and of the config file that marks a directory as a gallery.
PICTURE_EXTENSIONS = (".jpg", ".jpeg")
CONFIG_EXTENSION = ".galleryrc"


def is_file() -> Column:
    """Return whether the entry is a regular file."""
    return col("type") == "file"


def has_picture_extension() -> Column:
    """Return whether the entry has a picture extension. Tombstones have no type, so only this check applies to them."""
    return col("ext1").isin(*PICTURE_EXTENSIONS)


def is_picture() -> Column:
    """Return whether the entry is a regular file with a picture extension."""
    return is_file() & has_picture_extension()


def is_config() -> Column:
    """Return whether the entry has the gallery config extension. Type is ignored so that symlinks also count."""
    return col("ext1") == CONFIG_EXTENSION

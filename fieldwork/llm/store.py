"""Tables that cut lineage: written to the shared folder and read back."""

from fieldwork.session import stored

__all__ = ["stored"]

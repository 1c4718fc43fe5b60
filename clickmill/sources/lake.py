"""Directory layout of the data lake."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Table paths under a data lake's root folder."""

    root: str
    events_name: str = "events"
    users_name: str = "users"

    @classmethod
    def at(cls, lake: "str | Lake") -> "Lake":
        """Create a ``Lake`` from a root path, or return an existing ``Lake`` unchanged."""
        return lake if isinstance(lake, Lake) else cls(lake)

    @property
    def events(self) -> str:
        """Path to the event table, partitioned by day."""
        return f"{self.root}/{self.events_name}"

    @property
    def users(self) -> str:
        """Path to the user profile table, partitioned by snapshot date."""
        return f"{self.root}/{self.users_name}"

    @property
    def products(self) -> str:
        """Path to the versioned product table that loads are merged into."""
        return f"{self.root}/products"

    @property
    def unreadable_documents(self) -> str:
        """Path to the fetched user documents that failed to parse, stored per snapshot."""
        return f"{self.root}/unreadable_documents"

"""Pass a caller's columns through a search without column name collisions."""

from pyspark.sql import DataFrame

COLLISION_PREFIX = "text_"


class PassthroughColumns:
    """The columns of a text table that a search does not read.

    They get unique temporary aliases during the search. If an original name collides with a result
    column, it is restored with ``COLLISION_PREFIX`` prepended, repeatedly until it is unique.

    Attributes:
        texts: the input table with the aliases applied.
    """

    def __init__(self, texts: DataFrame, by: str | None = None):
        search_cols = {name.lower() for name in ("text", by) if name}
        aliases = [
            n if n.lower() in search_cols else f"_own_{i}"
            for i, n in enumerate(texts.columns)
        ]
        self.texts = texts.toDF(*aliases)
        self._originals = dict(zip(aliases, texts.columns))

    def name_of(self, original: str) -> str:
        """Return a column's alias in ``texts``."""
        aliases = (
            alias
            for alias, name in self._originals.items()
            if name.lower() == original.lower()
        )
        return next(aliases, original)

    def restored(self, result: DataFrame) -> DataFrame:
        """Restore the original column names, prefixing any that collide."""
        added_cols = {
            name.lower() for name in result.columns if name not in self._originals
        }
        used_names = added_cols | {name.lower() for name in self._originals.values()}

        def make_unique(name: str) -> str:
            return (
                make_unique(COLLISION_PREFIX + name)
                if name.lower() in used_names
                else name
            )

        collisions = {
            alias: make_unique(name)
            for alias, name in self._originals.items()
            if name.lower() in added_cols
        }
        rename_map = self._originals | collisions
        return result.toDF(*(rename_map.get(name, name) for name in result.columns))

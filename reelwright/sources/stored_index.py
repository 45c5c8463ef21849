"""Storage layout and incremental updates for the search index."""

from pyspark.sql.functions import lit

from reelwright.operators.search import SearchIndex, update_index_statistics
from reelwright.operators.skew import materialize_with_size
from reelwright.session import materialize
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import Store, Write, replace


class StoredIndex:
    """A plain or stemmed search index persisted in a store.

    Postings are bucketed by film, so replacing a film touches only one bucket. Each bucket is sorted
    by term, so a query with few terms reads only the matching row groups.
    """

    def __init__(self, store: Store, stemmed: bool = False):
        self.store, self.stemmed = store, stemmed
        self.name = "stemmed_search" if stemmed else "search"
        self._postings = KeyedTable(
            store, f"{self.name}_postings", ["film_id"], sort_by=["term"]
        )
        self._films = KeyedTable(store, f"{self.name}_films", ["film_id"])
        self._statistics = [f"{self.name}_terms", f"{self.name}_fields"]

    def exists(self) -> bool:
        return self._postings.exists()

    def read(self) -> SearchIndex:
        statistics = map(self.store.read, self._statistics)
        return SearchIndex(
            self._postings.read(), *statistics, self._films.read(), self.stemmed
        )

    def overwrite(self, index: SearchIndex, run_no: int = 0) -> list[Write]:
        """Build the writes that replace the stored index with ``index``, setting ``loaded_by`` on its postings."""
        return [
            self._postings.overwrite(
                index.postings.withColumn("loaded_by", lit(run_no))
            ),
            self._films.overwrite(index.films),
            *map(replace, self._statistics, (index.terms, index.fields)),
        ]

    def upsert(self, updates: SearchIndex, run_no: int) -> list[Write]:
        """Build the writes that upsert the films in ``updates``, replacing all of their existing entries."""
        if not self.exists():
            return self.overwrite(updates, run_no)
        films = materialize_with_size(updates.films, ["film_id"])
        statistics = update_index_statistics(
            self.read(), materialize(self._postings.lookup(films)), updates
        )
        return [
            self._postings.upsert(
                updates.postings.withColumn("loaded_by", lit(run_no)), films
            ),
            self._films.upsert(films.rows, films),
            *map(replace, self._statistics, statistics),
        ]

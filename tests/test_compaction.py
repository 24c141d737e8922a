"""Compaction of a store never shows in what its readers find."""

from __future__ import annotations

import pytest

from gainboard.plans.jobs import ingest_batch
from gainboard.schemas import FACT_TABLES
from gainboard.sources.documents import load_snapshot_documents
from gainboard.sources.store import Store
from gainboard.sources.tables import table_path


def rows_of(frames):
    return {name: sorted(map(repr, frame.collect())) for name, frame in frames.items()}


def test_readers_see_the_same_rows(spark, sf0001, scratch_dir, monkeypatch):
    docs = load_snapshot_documents(spark, table_path(sf0001, "snapshot_docs"))
    store = Store(spark, f"{scratch_dir}/store", base=sf0001)
    ingest_batch(store, docs.filter("doc_id % 3 > 0"), by_day=True)
    begun = {name: store.read(name) for name in (*FACT_TABLES, "players")}
    before = rows_of(begun)
    counts = {r.table_name: r for r in store.batch_counts(FACT_TABLES).collect()}
    assert counts["stats"].n_batches > 5

    # A compaction that stops half-way changes nothing.
    with monkeypatch.context() as stopped:
        original = Store.write_batch

        def stop_at_clues(self, name, *args):
            if name == "clues":
                raise OSError("no space left")
            original(self, name, *args)
        stopped.setattr(Store, "write_batch", stop_at_clues)
        with pytest.raises(OSError):
            store.compact()
    assert rows_of({name: store.read(name) for name in begun}) == before

    assert store.compact()
    assert rows_of(begun) == rows_of({name: store.read(name) for name in begun}) == before
    assert {r.n_batches for r in store.batch_counts(FACT_TABLES).collect()} == {1}
    assert not store.compact()

    # Documents already taken in add nothing; new ones are appended as before.
    assert ingest_batch(store, docs.filter("doc_id % 3 > 0"))["stats"] == 0
    ingest_batch(store, docs)
    whole = Store(spark, f"{scratch_dir}/whole", base=sf0001)
    ingest_batch(whole, docs)
    assert rows_of({name: store.read(name) for name in FACT_TABLES}) == rows_of({name: whole.read(name) for name in FACT_TABLES})

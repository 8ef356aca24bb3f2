"""SHA-256 of texts that are stored in pieces."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(pieces: DataFrame, keys: list[str], order: str, texts: list[str], separator: str = "") -> DataFrame:
    """``keys`` and, for each text column, the lower-case hex digest of the key's texts joined in order.

    A task hashes one piece after the other, so a key may have more text than
    fits in memory. Null texts count as empty. No rows give no rows.
    """
    rows = pieces.select(*keys, order, *texts)
    # Sorting follows the keys' columns, so each key's pieces arrive one after another.
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, order)
    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    between = separator.encode("utf-8")

    def hashed(batches):
        last, digests = None, []
        names = [*keys, *texts]

        def finished(done):
            columns = list(zip(*[(*key, *values) for key, values in done], strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n)) for n, c in zip(names, columns, strict=True)], names)

        kinds: dict[str, pa.DataType] = {}
        for batch in batches:
            kinds.update({k: batch.schema.field(k).type for k in keys})
            done = []
            columns = [batch.column(k).to_pylist() for k in keys]
            contents = [batch.column(t).to_pylist() for t in texts]
            for row, key in enumerate(zip(*columns, strict=True)):
                if key != last:
                    if last is not None:
                        done.append((last, [d.hexdigest() for d in digests]))
                    last, digests = key, [hashlib.sha256() for _ in texts]
                else:
                    for digest in digests:
                        digest.update(between)
                for digest, content in zip(digests, contents, strict=True):
                    digest.update((content[row] or "").encode("utf-8"))
            if done:
                yield finished(done)
        if last is not None:
            yield finished([(last, [d.hexdigest() for d in digests])])

    schema = ", ".join([*[f"`{k}` {fields[k]}" for k in keys], *[f"`{t}` string" for t in texts]])
    return rows.mapInArrow(hashed, schema)

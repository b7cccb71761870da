"""Reading archives with payloads far larger than a read block."""

import gzip

import pyarrow as pa
import pytest

from pulsewatch.llm.warc import read_records, record_bytes


@pytest.mark.parametrize("packed", [False, True])
def test_large_payloads_come_back_whole(packed):
    payloads = [bytes(range(256)) * (1 << 14), b"", b"short\r\n", b"x" * (1 << 16)]
    records = [
        {
            "record_type": "response", "record_id": f"<urn:{k}>", "target_uri": None, "refers_to": None,
            "payload": payload, "payload_length": None, "payload_digest": None,
        }
        for k, payload in enumerate(payloads)
    ]
    archive = b"".join(part for record in records for part in record_bytes(record, "2024-01-01T00:00:00Z"))
    file = pa.BufferReader(gzip.compress(archive) if packed else archive)
    if packed:
        file = pa.CompressedInputStream(file, "gzip")
    assert [record["payload"] for record in read_records(file, [], True)] == payloads

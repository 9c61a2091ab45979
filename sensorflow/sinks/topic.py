"""Message-topic output: string values, no key, a fixed topic, at least once."""

from __future__ import annotations


def topic_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}

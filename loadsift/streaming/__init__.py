"""Tables maintained by Structured Streaming while tests run. Late-arriving rows are never dropped."""

"""DataFrame-to-DataFrame operators of the batch, serving, ingest and query layers."""

"""DataFrame-to-DataFrame operators: nesting, de-duplication, numbering, set differences,
message-log bookkeeping and retry policy evaluation."""

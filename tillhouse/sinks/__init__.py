"""Output sinks: folders with exactly-once batch writes, and keyed tables built on top of them."""

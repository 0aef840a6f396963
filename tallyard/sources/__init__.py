"""I/O for raw files, warehouse tables, exports, Kafka and temporary storage."""

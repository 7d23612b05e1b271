"""Sources and sinks: raw CSV layer, manifest, relational store, documents, lake paths."""

"""Export, validate, publish and reconcile dashboard tables for downstream consumers."""

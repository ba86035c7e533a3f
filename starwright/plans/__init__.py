"""Batch jobs for the supply-chain warehouse, composed from sources and operators."""

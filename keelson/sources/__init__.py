"""Readers that turn raw forum, log, publication and generic text inputs into typed DataFrames."""

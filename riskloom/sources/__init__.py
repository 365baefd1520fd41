"""Readers for payments, requests and stored state, and writers for results."""

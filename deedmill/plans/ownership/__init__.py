"""Ownership analytics: current owners, chains of title and networks of related buyers."""

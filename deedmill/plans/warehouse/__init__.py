"""Warehouse tables derived from the loaded data: latest, flat, nested and historical."""

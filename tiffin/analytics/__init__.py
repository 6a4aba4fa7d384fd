"""Reports on orders, restaurants, drivers, customers and locations, built from Silver."""

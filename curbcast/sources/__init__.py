"""Read inputs with explicit schemas and publish outputs atomically."""

"""Dependencies between flights through aircraft, connecting passengers and transfer bags."""

"""Data preparation for chart cells. Rendering is handled by the client."""

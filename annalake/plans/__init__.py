"""Entry points for load orchestration and run tracking."""

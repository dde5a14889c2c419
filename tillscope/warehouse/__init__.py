"""Jobs that load raw deliveries into typed warehouse tables and keep them up to date."""

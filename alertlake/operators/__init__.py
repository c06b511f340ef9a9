"""DataFrame-to-DataFrame operators over cleaned alerts and the alert store."""

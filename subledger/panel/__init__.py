"""Synchronization of the shop with the panel, the external system that runs the VPN."""

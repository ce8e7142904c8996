"""Jobs that extract, clean and load deliveries and publish the player view."""

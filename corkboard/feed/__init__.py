"""Feed jobs that extract rows from the source database and publish them to topics and streams."""

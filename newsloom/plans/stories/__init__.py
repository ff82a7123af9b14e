"""Jobs that track stories, their headlines and their authors over time."""

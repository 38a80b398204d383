"""Line sources, typed readers and report sinks."""

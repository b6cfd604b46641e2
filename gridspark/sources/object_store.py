"""An S3-compatible object store, which Spark reads directly through Hadoop's S3A connector."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyarrow.fs import S3FileSystem


@dataclass(frozen=True)
class ObjectStore:
    """Files under `path_prefix` in a bucket. Uses the cluster's credentials if no keys are set."""

    bucket_name: str
    path_prefix: str | None = None
    endpoint_url: str | None = None
    region: str | None = None
    virtual_hosted: bool = True
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    @property
    def root(self) -> str:
        """The bucket name joined with the path prefix."""
        return f"{self.bucket_name}/{self.path_prefix or ''}".rstrip("/")

    def address(self, path: str) -> str:
        """Return the S3A URI for a path relative to the prefix."""
        return f"s3a://{self.root}/{path.strip('/')}".rstrip("/")

    def file_system(self) -> S3FileSystem:
        """Return a PyArrow filesystem for Python tasks, configured like `reader_options`."""
        return S3FileSystem(
            access_key=self.access_key,
            secret_key=self.secret_key,
            region=self.region,
            endpoint_override=self.endpoint_url,
            force_virtual_addressing=self.virtual_hosted,
        )

    def reader_options(self) -> dict[str, str]:
        """Return per-bucket Hadoop settings, so that one session can read from several stores."""
        settings = {
            "endpoint": self.endpoint_url,
            "endpoint.region": self.region,
            "path.style.access": str(not self.virtual_hosted).lower(),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        prefix = f"fs.s3a.bucket.{self.bucket_name}"
        return {f"{prefix}.{key}": value for key, value in settings.items() if value}

"""Connection record schema, feature roles and attack taxonomy."""

# The 41 connection features, in the order they appear in a raw line.
FEATURES = (
    "duration",
    "protocol_type",
    "service",
    "flag",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)

# The 42nd field of a labelled line is either 'normal' or an attack name.
LABEL = "labels"
FIELDS = (*FEATURES, LABEL)

# Feature roles. The three categoricals are strings and together form a connection's signature.
CATEGORICAL = ("protocol_type", "service", "flag")
BINARY = (
    "land",
    "logged_in",
    "root_shell",
    "su_attempted",
    "is_host_login",
    "is_guest_login",
)
NUMBER_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL)
NUMERICAL = tuple(name for name in NUMBER_FEATURES if name not in BINARY)

# Sensors always report num_outbound_cmds as 0, so it is excluded from feature screening.
SCREENED_FEATURES = tuple(name for name in FEATURES if name != "num_outbound_cmds")

NORMAL = "normal"
ATTACK = "attack"

# Known labels, grouped by attack family.
_FAMILY_LABELS = {
    NORMAL: (NORMAL,),
    "DoS": (
        "apache2",
        "back",
        "land",
        "mailbomb",
        "neptune",
        "pod",
        "processtable",
        "smurf",
        "teardrop",
        "udpstorm",
    ),
    "Probe": ("ipsweep", "mscan", "nmap", "portsweep", "saint", "satan"),
    "R2L": (
        "ftp_write",
        "guess_passwd",
        "imap",
        "multihop",
        "named",
        "phf",
        "sendmail",
        "snmpgetattack",
        "snmpguess",
        "spy",
        "warezclient",
        "warezmaster",
        "worm",
        "xlock",
        "xsnoop",
    ),
    "U2R": (
        "buffer_overflow",
        "httptunnel",
        "loadmodule",
        "perl",
        "ps",
        "rootkit",
        "sqlattack",
        "xterm",
    ),
}
DEFAULT_TAXONOMY = {
    label: family for family, labels in _FAMILY_LABELS.items() for label in labels
}

RECORD_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMBER_FEATURES else 'string'}" for name in FIELDS
)


def get_feature_role(feature: str) -> str:
    """Return 'categorical', 'binary' or 'numerical'."""
    if feature in CATEGORICAL:
        return "categorical"
    return "binary" if feature in BINARY else "numerical"

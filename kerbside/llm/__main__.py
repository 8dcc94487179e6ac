from kerbside.cli import main
from kerbside.llm import queries

main(package="kerbside.llm", modules=[queries])

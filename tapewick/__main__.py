from tapewick.cli import main

main()
